"""Column expressions for money, dates and ERP codes. All run natively in the JVM."""
