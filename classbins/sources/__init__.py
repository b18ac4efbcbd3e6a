"""Readers and writers for any file system that Spark can access.

This package never deletes or overwrites data: writers fail if the output already exists.
"""
