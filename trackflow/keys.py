"""Composite key columns used throughout the library."""

# An individual_id is unique only within its species.
ANIMAL_KEY = ("species", "individual_id")
FIX_KEY = (*ANIMAL_KEY, "fix_time")
ANIMAL_WEEK_KEY = (*ANIMAL_KEY, "week_start")
