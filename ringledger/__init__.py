"""Subscriber, number-portability and signalling analytics for a mobile core network, on Spark."""
