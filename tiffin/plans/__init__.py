"""Scheduler entry points that run entire layers in dependency order."""
