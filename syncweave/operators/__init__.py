"""DataFrame operators of both sync flows; each is a function of input frames."""
