"""Scalar column expressions, evaluated entirely in the JVM."""
