"""Readers with declared schemas, file and message sources, landed-log parsing and sinks."""
