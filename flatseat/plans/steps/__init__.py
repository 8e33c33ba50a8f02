"""Jobs that apply each generic operator to the tables in isolation.

The wide table is built in a single fused pass. These jobs expose the individual steps as tables,
for inspecting one step or for building a table with a different shape.
"""
