"""Table operators: schema conforming, cleaning, survivorship and table sinks."""
