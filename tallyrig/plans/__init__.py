"""Named queries: each function takes a session and the landing folder and returns a DataFrame.

These are the entry points a scheduler or notebook calls; ``tallyrig.plans.jobs`` wraps the
ones that run as standalone jobs with input and output locations.
"""
