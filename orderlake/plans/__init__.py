"""Order-domain jobs composed from the operators, sources and streams."""
