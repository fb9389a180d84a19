"""Column expressions shared by the jobs: text tokens, number cells and great-circle geometry.

Every helper returns a built-in Spark ``Column`` so that it stays inside whole-stage code
generation; none of them evaluates Python per row.
"""
