"""Streaming and incremental versions of the analyses.

``streams`` holds sources, runners and sinks, ``operators`` the incremental
logic, and ``jobs`` ready-made jobs over a tables folder.
"""
