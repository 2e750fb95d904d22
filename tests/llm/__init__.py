"""Tests for the training-data operators. All documents, insults, hosts and benchmark items in them are synthetic."""
