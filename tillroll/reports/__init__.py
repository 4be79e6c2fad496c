"""Sales, product, customer, stock and basket reports. They read current rows to avoid double-counting resent records."""
