"""Models of match outcomes and goals: fitting, scoring, selection and explanation."""
