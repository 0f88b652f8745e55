"""DataFrame -> DataFrame operators over keyed logs."""
