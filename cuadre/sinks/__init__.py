"""Writers that keep reruns safe: dynamic partition replacement."""
