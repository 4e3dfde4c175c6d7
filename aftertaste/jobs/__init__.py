"""Restartable batch jobs. Each reads input tables or upstream job outputs and writes to a workspace."""
