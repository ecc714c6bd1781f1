"""Pipeline stages as DataFrame -> DataFrame functions."""
