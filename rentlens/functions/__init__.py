"""Column expressions: functions from columns to columns that run inside the JVM."""
