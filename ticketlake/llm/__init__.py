"""Operators that prepare text collections for training language models.

Each module holds one operator. Nothing else in the library imports this
package, so it can be left out of a deployment that only runs the service-desk
jobs.
"""
