"""Hypothesis settings for the corpus operator tests."""

from hypothesis import settings

# Disable deadlines because a test's first example includes the time to load Arrow's kernels.
settings.register_profile("corpus", deadline=None, derandomize=True)
settings.load_profile("corpus")
