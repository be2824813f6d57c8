"""Batch jobs that load, publish and maintain the tables of a warehouse."""
