"""Reusable DataFrame transformations, designed so that a skewed key cannot overload a task."""
