"""End-to-end plans: each composes operators into one lazy DataFrame."""
