"""DataFrame-to-DataFrame operators of the mart; none of them triggers an action
unless its docstring says so."""
