"""Column expressions shared by the reports: money, dates, labels and links."""
