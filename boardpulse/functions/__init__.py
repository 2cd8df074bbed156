"""Column expressions for the shift calendar, wire format, form input and board grid."""
