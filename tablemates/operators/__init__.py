"""Business logic implemented as DataFrame transformations, with no table reads or writes."""
