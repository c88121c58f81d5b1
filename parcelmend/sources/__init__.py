"""Readers and writers: register and snapshot tables, the address service, run outputs."""
