from epitally.llm.cli import main

main()
