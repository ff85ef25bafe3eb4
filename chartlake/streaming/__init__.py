"""Structured Streaming jobs. Each run resumes from its checkpoint, processes all available data and stops.

No job uses a watermark: pages and listings can arrive arbitrarily late and must still be processed.
"""
