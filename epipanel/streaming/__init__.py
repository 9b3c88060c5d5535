"""Live tables updated incrementally by Structured Streaming as new source files arrive.

Each job processes all files that have arrived since its last run on the same warehouse and returns
its table. Corrections can arrive arbitrarily late, so no job uses a watermark to drop late data.
"""
