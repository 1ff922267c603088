"""Pipeline jobs that move data between lake layers."""
