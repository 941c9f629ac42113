"""flowsni: name the server behind an encrypted TCP flow from its packet and byte counters.

The library reads flow-meter exports (typed tables or raw CSV log text), profiles the most
frequent TLS server names, scales the six counters, builds reproducible class-balanced
train/test sets, scores flows with stored or freshly trained feed-forward classifiers and
evaluates them, all as Spark DataFrame jobs.
"""

from flowsni.schema import FEATURES, RAW_FEATURES, RAW_LABEL, HEADER_PREFIX

__all__ = ["FEATURES", "RAW_FEATURES", "RAW_LABEL", "HEADER_PREFIX"]
