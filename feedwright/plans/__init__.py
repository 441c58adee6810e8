"""Restartable jobs that apply the operators to stored tables and directories."""
