"""Column expressions shared by the jobs. All are independent of session settings."""
