"""Order processing logic, expressed as DataFrame transformations."""
