"""DataFrame transformations.

Graph operators take edges as ``(src, dst)`` and return vertices as ``id``. Unless documented
otherwise, keys may be of any type but must not be null. Where an operator accepts ``by``, those
columns group the rows into independent graphs that are processed together.
"""
