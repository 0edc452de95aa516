"""End-to-end jobs. Each job stages its result once, then writes its sinks from the staged copy,
so side-effecting steps (downloads, model calls) are not repeated per sink."""
