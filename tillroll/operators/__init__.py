"""Generic DataFrame operators that are independent of the retail domain and robust to key skew."""
