"""Graph analytics jobs for staff, readers and titles."""
