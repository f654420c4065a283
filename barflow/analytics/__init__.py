"""Reports and indicators computed from the warehouse's one-minute bars."""
