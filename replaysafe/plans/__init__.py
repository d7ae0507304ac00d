"""Whole-history plans: what a stream of deliveries or a log of append calls
commits, computed in one distributed batch."""
