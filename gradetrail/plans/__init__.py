"""DataFrame transformations that build the inspection history from the raw extracts and register.

`stages.Stages` wires them together for an input folder.
"""
