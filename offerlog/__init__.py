"""Spark jobs over a numbered log of compute-node resource offers.

The log is kept by a contract and mirrored into a store by sync runs.  The
package ingests the log incrementally and without duplicates, finds and
refills holes in the index sequence, keeps one summary row per node and
reports which nodes were active on a UTC day.
"""

__version__ = "0.1.0"
