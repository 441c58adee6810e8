"""Declarative, validated dataset and report definitions that configure the jobs."""
