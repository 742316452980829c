"""The shop's data model, from staged sources to the order mart, as DataFrame transformations."""
