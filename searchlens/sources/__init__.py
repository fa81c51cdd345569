"""Readers and writers: message log, snapshot stores, report log, topics."""
