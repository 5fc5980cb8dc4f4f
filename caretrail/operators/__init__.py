"""Reusable DataFrame operators. Each documents how it handles skewed keys."""
