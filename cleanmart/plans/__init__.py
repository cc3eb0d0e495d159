"""Order-cleaning jobs composed from the operators. Their steps are order-dependent."""
