"""Structured Streaming jobs on the order lifecycle topic.

Each ``start_*`` function takes a :class:`~doorstep.streaming.subscription.Subscription` and its
sinks, and returns the running query.
"""
