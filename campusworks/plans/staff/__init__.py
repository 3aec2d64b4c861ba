"""Staff document collection and payroll checks."""
