"""DataFrame transformations shared by batch and streaming jobs.

``slicing``, ``ordering``, ``quantiles``, ``joins`` and ``graphs`` are the primitives the other
operators use to handle data skew, where one vehicle, location or value accounts for a large share
of rows. Operators that use them trigger Spark jobs eagerly, to measure sizes or to materialize an
intermediate result, so their input must not change while their result is in use.
"""
