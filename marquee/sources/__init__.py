"""Feed scans: the stored feed tables and the CSV files as they are delivered."""
