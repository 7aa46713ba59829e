"""Business reports: the three core questions, rankings, growth and market mix."""
