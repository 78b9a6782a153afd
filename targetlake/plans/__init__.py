"""The literacy indicator pipeline built from the generic operators."""
