"""Readers for the input tables and the publisher's file formats."""
