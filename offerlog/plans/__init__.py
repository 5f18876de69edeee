"""Whole runs composed from the operators: sync, repair, roll up, report."""
