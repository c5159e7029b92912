"""The warehouse build, the load and append jobs, and every report."""
