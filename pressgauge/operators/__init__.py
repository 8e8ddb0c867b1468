"""DataFrame transformations. They take their input tables as arguments and are independent of storage location."""
