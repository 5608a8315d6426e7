"""Continuously maintained views over change logs (Structured Streaming).

Changes travel as appended rows through keyed stateful processors
(``transformWithState``, Row API): a first stage keyed by the child's record key
turns each child's latest version into at most one retraction and one upsert
for its parent; a second stage keyed by the parent keeps the parent row and its
children in state and emits one versioned output per changed parent and
micro-batch. State never expires, since a quiet key may still be joined later.
"""
