"""Readers that turn raw line tables into typed, validated rows, and writers."""
