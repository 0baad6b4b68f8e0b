"""Readers and writers of the registry, topic, fact and rollup stores."""
