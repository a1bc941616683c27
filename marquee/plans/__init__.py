"""Layer, report, audit and change plans built from the operators."""
