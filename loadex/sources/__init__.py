"""Readers and writers: catalog tables, text and whole files, CSV loads and exports."""
