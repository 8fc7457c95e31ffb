"""Readers for transcript files and the record log, and the JDBC warehouse export."""
