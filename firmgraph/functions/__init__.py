"""Column-level functions: each takes and returns Spark ``Column`` objects.

Almost all are compositions of built-in JVM functions (regular expressions,
higher-order array functions), so they stay inside whole-stage code generation.
The few Python helpers (entity decoding, JSON replies with Python JSON rules,
token-set scoring) are Arrow-batched pandas UDFs over short strings.
"""
