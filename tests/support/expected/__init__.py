"""Mixins for :class:`tests.support.brute_force.BruteForceReference`, grouped by topic."""
